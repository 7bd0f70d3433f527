-- Distinct live laboratory order lines of kept visits.
SELECT DISTINCT o.TransactionID, o.ItemID, o.VisitID, o.MRN, o.TransactionDate,
       o.TransactionTime, o.ParamedicName, o.ItemName1
FROM charge_order o
WHERE o.OrderKind = 'LAB' AND o.IsDeleted = false
  AND o.VisitID IN (SELECT VisitID FROM visit
                    WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
