-- Live untyped notes with text of kept visits, by author type.
SELECT n.VisitID AS VisitID, CASE WHEN n.GCParamedicMasterType = 'X019^001' THEN 'PhysicianNote' ELSE 'NursingNote' END AS SectionType, CAST(n.ID AS VARCHAR) AS SourceID,
       strftime(n.NoteDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(n.NoteTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(n.NoteTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(n.NoteTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(n.NoteTime, ':', 1) AS INTEGER), TRY_CAST(split_part(n.NoteTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(n.NoteTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(n.NoteTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(n.NoteTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(n.NoteTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(n.NoteTime, ':', 1) AS INTEGER), TRY_CAST(split_part(n.NoteTime, ':', 2) AS INTEGER), TRY_CAST(split_part(n.NoteTime, ':', 3) AS INTEGER))
        WHEN trim(n.NoteTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       n.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       n.NoteText AS SectionText
FROM (SELECT DISTINCT * FROM visit_note WHERE IsDeleted = false AND GCNoteType IS NULL
      AND NOT trim(COALESCE(NoteText, ''), ' ') = '') n
WHERE n.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
