-- Discharged-or-staying inpatient/emergency visits in status X020^005, or names containing "bin".
SELECT VisitID FROM visit
WHERE (GCVisitStatus = 'X020^005'
       AND (DepartmentID IN ('INPATIENT', 'EMERGENCY') OR (LOSInDay > 3 OR DischargeDate IS NULL)))
   OR lower(PatientName) LIKE '%bin%'
