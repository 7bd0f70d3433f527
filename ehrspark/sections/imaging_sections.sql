-- Live imaging order lines of kept visits with every report text of the item.
SELECT o.VisitID AS VisitID, 'Imaging' AS SectionType, CAST(o.TransactionID AS VARCHAR) AS SourceID,
       strftime(o.TransactionDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(o.TransactionTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(o.TransactionTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(o.TransactionTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 3) AS INTEGER))
        WHEN trim(o.TransactionTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       o.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       concat(o.ItemName1, ': ', (SELECT string_agg(COALESCE(x.t, ''), '; ' ORDER BY x.t NULLS FIRST)
               FROM (SELECT r.ChargeTransactionID AS tid, d.ItemID AS iid, d.TestResult1 AS t
                     FROM (SELECT ChargeTransactionID, unnest(Details) AS d FROM imaging_result) r) x
               WHERE x.tid = o.TransactionID AND x.iid = o.ItemID)) AS SectionText, o.ItemID
FROM charge_order o
WHERE o.OrderKind = 'IMAGING' AND o.IsDeleted = false AND o.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
