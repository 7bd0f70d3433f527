-- Per patient: diagnosis and vital-sign sections of kept visits carrying the patient's MRN, newest first.
WITH kv AS (SELECT VisitID, MRN FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006'),
dx AS (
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
),
vs AS (
SELECT o.VisitID AS VisitID, 'VitalSign' AS SectionType, CAST(o.ID AS VARCHAR) AS SourceID,
       strftime(o.ObservationDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(o.ObservationTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(o.ObservationTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(o.ObservationTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 3) AS INTEGER))
        WHEN trim(o.ObservationTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       o.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       (SELECT string_agg(item, '; ' ORDER BY item) FROM (
          SELECT concat(s.VitalSignLabel, ': ', CASE WHEN trim(COALESCE(s.VitalSignValue, ''), ' ') = '' THEN '-' WHEN s.GCValueType = 'X103^001' THEN concat(s.VitalSignValue, ' ', s.ValueUnit) ELSE s.VitalSignValue END) AS item
          FROM (SELECT unnest(o.VitalSigns) AS s) WHERE s.IsDeleted = false)) AS SectionText
FROM observation o
WHERE o.ObservationKind = 'VITAL' AND o.IsDeleted = false AND o.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
)
SELECT p.MRN, p.FullName,
  COALESCE((SELECT list({'VisitID': d.VisitID, 'SourceID': d.SourceID, 'SectionDate': d.SectionDate,
                        'SectionText': d.SectionText}
            ORDER BY d.SectionDate DESC NULLS LAST, d.SourceID DESC NULLS LAST, d.VisitID DESC,
                     d.SectionText DESC NULLS LAST)
            FROM dx d JOIN kv ON kv.VisitID = d.VisitID WHERE kv.MRN = p.MRN), []) AS diagnoses,
  COALESCE((SELECT list({'VisitID': x.VisitID, 'SourceID': x.SourceID, 'SectionDate': x.SectionDate,
                        'SectionTime': x.SectionTime, 'SectionText': x.SectionText}
            ORDER BY x.SectionDate DESC NULLS LAST, x.SectionTime DESC NULLS LAST,
                     x.SourceID DESC NULLS LAST, x.VisitID DESC, x.SectionText DESC NULLS LAST)
            FROM vs x JOIN kv ON kv.VisitID = x.VisitID WHERE kv.MRN = p.MRN), []) AS vital_signs
FROM patient p
