-- Visits whose patient name contains "an", ignoring case.
SELECT VisitID FROM visit WHERE lower(PatientName) LIKE '%an%'
