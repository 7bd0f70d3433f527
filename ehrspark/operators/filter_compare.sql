-- Visits whose status differs from the cancelled code (NULL never matches).
SELECT VisitID FROM visit WHERE GCVisitStatus <> 'X020^006'
