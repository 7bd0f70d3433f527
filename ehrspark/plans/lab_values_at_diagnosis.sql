WITH people AS (
    SELECT v.VisitID, coalesce(CAST(r.MRN AS VARCHAR), 'GUEST-' || r.GuestID) AS patient_key
    FROM visit v JOIN registration r USING (RegistrationID)
    WHERE v.GCVisitStatus <> 'X020^006' AND (r.MRN IS NOT NULL OR r.GuestID IS NOT NULL)
), results AS (
    SELECT DISTINCT p.patient_key, l.ItemID, l.FractionName1, o.TransactionDate AS result_date, l.ChargeTransactionID,
           coalesce(l.TextValue, CAST(l.MetricResultValue AS VARCHAR)) AS result, l.ResultFlag
    FROM lab_result l JOIN charge_order o ON o.TransactionID = l.ChargeTransactionID AND o.ItemID = l.ItemID
    JOIN people p ON p.VisitID = o.VisitID
    WHERE o.OrderKind = 'LAB' AND o.IsDeleted = false
), pairs AS (
    SELECT d.ID AS diagnosis_id, p.patient_key, d.DifferentialDate, r.ItemID, r.FractionName1, r.result_date, r.result,
           r.ResultFlag, row_number() OVER (
               PARTITION BY d.ID, r.ItemID, r.FractionName1
               ORDER BY r.result_date DESC, r.ChargeTransactionID DESC, r.result DESC NULLS LAST,
                        r.ResultFlag DESC NULLS LAST) AS place
    FROM (SELECT DISTINCT * FROM diagnosis WHERE IsDeleted = false) d JOIN people p USING (VisitID)
    JOIN results r ON r.patient_key = p.patient_key AND r.result_date <= d.DifferentialDate
)
SELECT diagnosis_id, patient_key, DifferentialDate, ItemID, FractionName1, result_date, result, ResultFlag
FROM pairs WHERE place = 1
