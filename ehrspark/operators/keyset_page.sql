-- The 100 smallest VisitIDs above 123 (any status) and the page's highest id.
WITH page AS (
  SELECT VisitID FROM visit WHERE VisitID > 123 ORDER BY VisitID LIMIT 100
)
SELECT VisitID, (SELECT max(VisitID) FROM page) AS page_cursor FROM page
