-- History document order of kept visits: MRN (NULL first), newest date, highest id.
SELECT CAST(row_number() OVER (ORDER BY MRN ASC NULLS FIRST, VisitDate DESC, VisitID DESC)
            AS BIGINT) AS position,
       VisitID, MRN, VisitDate
FROM visit
WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006'
