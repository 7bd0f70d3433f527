-- Distinct live laboratory order lines of kept visits with their ordered results.
WITH lines AS (
      SELECT DISTINCT *,
        concat(FractionName1, ' = ', COALESCE(TextValue, CAST(MetricResultValue AS VARCHAR)), ' ',
               MetricUnit,
               CASE WHEN ResultFlag IS NOT NULL AND ResultFlag <> 'N'
                    THEN ' (' || ResultFlag || ')' END,
               CASE WHEN trim(COALESCE(ReferenceRange, ''), ' ') <> ''
                         THEN ' [ref: ' || ReferenceRange || ']'
                    WHEN GCLabTestResultType = 'NUMERIC'
                         THEN concat(' [ref: ', CAST(MinMetricNormalValue AS VARCHAR), ' - ',
                                     CAST(MaxMetricNormalValue AS VARCHAR), ']')
                    ELSE concat(' [ref: ', TextNormalValue, ']') END) AS line
      FROM lab_result
    ),
orders AS (
  SELECT DISTINCT TransactionID, ItemID, VisitID, MRN, TransactionDate, TransactionTime,
         ParamedicName, ItemName1
  FROM charge_order
  WHERE OrderKind = 'LAB' AND IsDeleted = false AND VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
)
SELECT o.VisitID AS VisitID, 'Laboratory' AS SectionType, CAST(o.TransactionID AS VARCHAR) AS SourceID,
       strftime(o.TransactionDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(o.TransactionTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(o.TransactionTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(o.TransactionTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 3) AS INTEGER))
        WHEN trim(o.TransactionTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       o.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, EXISTS (SELECT 1 FROM lines l WHERE l.ChargeTransactionID = o.TransactionID AND l.ItemID = o.ItemID
                  AND l.ResultFlag IS NOT NULL AND l.ResultFlag <> 'N') AS IsAbnormal,
       concat(o.ItemName1, ': ', (SELECT string_agg(l.line, '; ' ORDER BY l.ItemDisplayOrder NULLS FIRST,
                 l.FractionDisplayOrder NULLS FIRST, l.line)
               FROM lines l WHERE l.ChargeTransactionID = o.TransactionID AND l.ItemID = o.ItemID)) AS SectionText, o.ItemID
FROM orders o
