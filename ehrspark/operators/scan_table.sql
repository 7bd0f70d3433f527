-- The visit table's declared columns, every row.
SELECT VisitID, RegistrationID, RegistrationNo, MRN, PatientName, VisitDate, VisitTime,
       GCVisitStatus, CustomerType, BusinessPartnerName, DischargeDate, LOSInDay
FROM visit
