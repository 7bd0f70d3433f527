-- Distinct diagnosis rows of kept visits with the record and visit MRN.
SELECT DISTINCT d.ID, d.VisitID, d.MRN AS record_MRN, v.MRN AS visit_MRN, v.VisitDate,
       d.DiagnoseName, d.IsDeleted
FROM diagnosis d JOIN visit v ON v.VisitID = d.VisitID
WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006'
