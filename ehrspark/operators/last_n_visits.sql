-- Newest three kept visits per visit MRN; guest visits (NULL MRN) rank as one group.
SELECT VisitID, group_key, rn FROM (
  SELECT v.VisitID, CAST(v.MRN AS VARCHAR) AS group_key,
         CAST(1 + (SELECT count(*) FROM visit w
                   WHERE w.GCVisitStatus IS NOT NULL AND w.GCVisitStatus <> 'X020^006'
                     AND w.MRN IS NOT DISTINCT FROM v.MRN
                     AND (w.VisitDate > v.VisitDate
                          OR (w.VisitDate = v.VisitDate AND (
                                (w.VisitTime IS NOT NULL AND v.VisitTime IS NULL)
                             OR (w.VisitTime IS NOT NULL AND v.VisitTime IS NOT NULL
                                 AND w.VisitTime > v.VisitTime)
                             OR (w.VisitTime IS NOT DISTINCT FROM v.VisitTime
                                 AND w.VisitID > v.VisitID))))) AS INTEGER) AS rn
  FROM visit v
  WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006'
) ranked
WHERE rn <= 3
