-- Newest three kept visits per identity (registration MRN, else GUEST-<GuestID>).
WITH keyed AS (
  SELECT v.VisitID, v.VisitDate, v.VisitTime,
         COALESCE(CAST(r.MRN AS VARCHAR), 'GUEST-' || COALESCE(CAST(r.GuestID AS VARCHAR), ''))
             AS group_key
  FROM visit v JOIN registration r ON r.RegistrationID = v.RegistrationID
  WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006'
)
SELECT VisitID, group_key, rn FROM (
  SELECT k.VisitID, k.group_key,
         CAST(1 + (SELECT count(*) FROM keyed w
                   WHERE w.group_key = k.group_key
                     AND (w.VisitDate > k.VisitDate
                          OR (w.VisitDate = k.VisitDate AND (
                                (w.VisitTime IS NOT NULL AND k.VisitTime IS NULL)
                             OR (w.VisitTime IS NOT NULL AND k.VisitTime IS NOT NULL
                                 AND w.VisitTime > k.VisitTime)
                             OR (w.VisitTime IS NOT DISTINCT FROM k.VisitTime
                                 AND w.VisitID > k.VisitID))))) AS INTEGER) AS rn
  FROM keyed k
) ranked
WHERE rn <= 3
