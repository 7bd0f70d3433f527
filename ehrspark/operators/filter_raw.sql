-- Visits from 2023 on with a stay of at least two days.
SELECT VisitID FROM visit WHERE VisitDate >= DATE '2023-01-01' AND LOSInDay >= 2
