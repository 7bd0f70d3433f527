-- Live diagnoses of kept visits (copies once) as Diagnosis sections.
SELECT d.VisitID AS VisitID, 'Diagnosis' AS SectionType, CAST(d.ID AS VARCHAR) AS SourceID,
       strftime(d.DifferentialDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(d.DifferentialTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(d.DifferentialTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(d.DifferentialTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(d.DifferentialTime, ':', 1) AS INTEGER), TRY_CAST(split_part(d.DifferentialTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(d.DifferentialTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(d.DifferentialTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(d.DifferentialTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(d.DifferentialTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(d.DifferentialTime, ':', 1) AS INTEGER), TRY_CAST(split_part(d.DifferentialTime, ':', 2) AS INTEGER), TRY_CAST(split_part(d.DifferentialTime, ':', 3) AS INTEGER))
        WHEN trim(d.DifferentialTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       d.ParamedicName AS AuthorName, d.DiagnoseType AS DiagnosisType, false AS IsAbnormal,
       concat('Diagnosis (', COALESCE(d.DiagnoseType, '-'), '): ', d.DiagnosisText,
              CASE WHEN d.DiagnoseName IS NOT NULL THEN ' [' || d.DiagnoseName || ']' END) AS SectionText
FROM (SELECT DISTINCT * FROM diagnosis WHERE IsDeleted = false) d
WHERE d.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
