-- Result lines per ordered lab item: full and short forms, and the abnormal flag.
WITH lines AS (
  SELECT DISTINCT *,
    concat(FractionName1, ' = ', COALESCE(TextValue, CAST(MetricResultValue AS VARCHAR)), ' ',
           MetricUnit,
           CASE WHEN ResultFlag IS NOT NULL AND ResultFlag <> 'N'
                THEN ' (' || ResultFlag || ')' END) AS short_line,
    CASE WHEN ResultFlag IS NOT NULL AND ResultFlag <> 'N' THEN true ELSE false END AS abn,
    CASE WHEN trim(COALESCE(ReferenceRange, ''), ' ') <> ''
              THEN ' [ref: ' || ReferenceRange || ']'
         WHEN GCLabTestResultType = 'NUMERIC'
              THEN concat(' [ref: ', CAST(MinMetricNormalValue AS VARCHAR), ' - ',
                          CAST(MaxMetricNormalValue AS VARCHAR), ']')
         ELSE concat(' [ref: ', TextNormalValue, ']') END AS ref_part
  FROM lab_result
)
SELECT ChargeTransactionID, ItemID,
       string_agg(short_line || ref_part, '; ' ORDER BY ItemDisplayOrder ASC NULLS FIRST,
                  FractionDisplayOrder ASC NULLS FIRST,
                  (short_line || ref_part)) AS result_text,
       string_agg(short_line, '; ' ORDER BY ItemDisplayOrder ASC NULLS FIRST,
                  short_line) AS result_text_short,
       bool_or(abn) AS is_abnormal
FROM lines
GROUP BY ChargeTransactionID, ItemID
