-- Flagged laboratory result lines of kept visits with their order line.
WITH lines AS (
  SELECT DISTINCT * FROM lab_result WHERE ResultFlag IS NOT NULL AND ResultFlag <> 'N'
),
orders AS (
  SELECT DISTINCT TransactionID, ItemID, VisitID, TransactionDate, ItemName1
  FROM charge_order
  WHERE OrderKind = 'LAB' AND IsDeleted = false AND VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
)
SELECT o.VisitID, o.TransactionID, o.ItemID, o.TransactionDate, o.ItemName1, l.FractionName1,
       COALESCE(l.TextValue, CAST(l.MetricResultValue AS VARCHAR)) AS result, l.MetricUnit, l.ResultFlag,
       concat(l.FractionName1, ' = ', COALESCE(l.TextValue, CAST(l.MetricResultValue AS VARCHAR)), ' ',
              l.MetricUnit, ' (' || l.ResultFlag || ')',
              CASE WHEN trim(COALESCE(l.ReferenceRange, ''), ' ') <> '' THEN ' [ref: ' || l.ReferenceRange || ']'
                   WHEN l.GCLabTestResultType = 'NUMERIC'
                        THEN concat(' [ref: ', CAST(l.MinMetricNormalValue AS VARCHAR), ' - ',
                                    CAST(l.MaxMetricNormalValue AS VARCHAR), ']')
                   ELSE concat(' [ref: ', l.TextNormalValue, ']') END) AS line
FROM orders o JOIN lines l ON l.ChargeTransactionID = o.TransactionID AND l.ItemID = o.ItemID
