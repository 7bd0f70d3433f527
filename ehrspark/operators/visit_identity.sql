-- Every visit with registration, patient and guest attached, and its identity key.
SELECT v.VisitID, v.RegistrationNo, r.MRN, r.GuestID,
       COALESCE(CAST(r.MRN AS VARCHAR), 'GUEST-' || COALESCE(CAST(r.GuestID AS VARCHAR), ''))
           AS patient_key,
       (SELECT p.FullName FROM patient p WHERE p.MRN = r.MRN) AS PatientFullName,
       (SELECT g.FullName FROM guest g WHERE g.GuestID = r.GuestID) AS GuestFullName,
       r.GCTriage
FROM visit v
LEFT JOIN registration r ON r.RegistrationID = v.RegistrationID
