-- The patient's live allergy list on every kept visit of a patient with one.
WITH live AS (
  SELECT MRN, a.Allergen AS Allergen
  FROM (SELECT MRN, unnest(Allergies) AS a FROM patient)
  WHERE a IS NOT NULL AND COALESCE(a.IsDeleted, false) = false
)
SELECT v.VisitID AS VisitID, 'Allergy' AS SectionType, CAST(NULL AS VARCHAR) AS SourceID,
       CAST(NULL AS VARCHAR) AS SectionDate,
       CAST(NULL AS TIMESTAMP) AS SectionTime,
       CAST(NULL AS VARCHAR) AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       'Alergi: ' || COALESCE((SELECT string_agg(l.Allergen, '; ' ORDER BY l.Allergen)
                                 FROM live l WHERE l.MRN = v.MRN AND l.Allergen IS NOT NULL), '') AS SectionText
FROM visit v
WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006'
  AND EXISTS (SELECT 1 FROM live l WHERE l.MRN = v.MRN)
