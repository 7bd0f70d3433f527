-- Visits whose status is present and not cancelled.
SELECT VisitID, RegistrationID, MRN, VisitDate, VisitTime, GCVisitStatus
FROM visit
WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006'
