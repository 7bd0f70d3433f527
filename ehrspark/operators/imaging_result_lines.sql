-- Imaging result texts per transaction and item, across report headers.
SELECT ChargeTransactionID, ItemID,
       string_agg(COALESCE(t, ''), '; ' ORDER BY t ASC NULLS FIRST) AS result_text
FROM (SELECT ChargeTransactionID, d.ItemID AS ItemID, d.TestResult1 AS t
      FROM (SELECT ChargeTransactionID, unnest(Details) AS d FROM imaging_result)
      WHERE d IS NOT NULL AND d.ItemID IS NOT NULL)
GROUP BY ChargeTransactionID, ItemID
