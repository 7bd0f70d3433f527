-- First profile: subjective notes of kept visits without a live complaint.
SELECT n.VisitID AS VisitID, 'ChiefComplaint' AS SectionType, CAST(n.ID AS VARCHAR) AS SourceID,
       strftime(n.NoteDate, '%Y-%m-%d') AS SectionDate,
       n.NoteTime AS SectionTime,
       concat(n.ParamedicName, ' (Entried By: ', n.CreatedByName, ')') AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, CAST(NULL AS BOOLEAN) AS IsAbnormal,
       n.NoteText AS SectionText
FROM (SELECT DISTINCT * FROM visit_note WHERE IsDeleted = false AND GCPatientNoteType = 'X011^007'
      AND NOT trim(COALESCE(NoteText, ''), ' ') = '') n
WHERE n.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
  AND NOT EXISTS (SELECT 1 FROM chief_complaint c WHERE c.VisitID = n.VisitID AND c.IsDeleted = false)
