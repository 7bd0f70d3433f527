-- Live review-of-system headers of kept visits, listing live findings in text order.
SELECT o.VisitID AS VisitID, 'ReviewOfSystem' AS SectionType, CAST(o.ID AS VARCHAR) AS SourceID,
       strftime(o.ObservationDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(o.ObservationTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(o.ObservationTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(o.ObservationTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 3) AS INTEGER))
        WHEN trim(o.ObservationTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       o.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       (SELECT string_agg(item, '; ' ORDER BY item) FROM (
          SELECT concat(s.ROSystem, ': ', CASE WHEN s.IsNotExamined THEN 'Not Examined' WHEN s.IsNormal THEN 'Normal' WHEN s.IsOther THEN 'Other' ELSE 'Abnormal' END, CASE WHEN NOT trim(COALESCE(s.Remarks, ''), ' ') = '' THEN ' : ' || s.Remarks END) AS item
          FROM (SELECT unnest(o.Systems) AS s) WHERE s.IsDeleted = false)) AS SectionText
FROM observation o
WHERE o.ObservationKind = 'ROS' AND o.IsDeleted = false AND o.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
