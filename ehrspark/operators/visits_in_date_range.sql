-- Kept visits dated within 2023 (inclusive bounds).
SELECT VisitID, RegistrationID, MRN, VisitDate, VisitTime, GCVisitStatus
FROM visit
WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006'
  AND VisitDate BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
