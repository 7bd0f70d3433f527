-- Kept visits whose patient (registration with MRN) or guest (without) name contains the sample guest name.
WITH n AS (SELECT lower((SELECT trim(FullName, ' ') FROM guest WHERE trim(FullName, ' ') <> ''
   ORDER BY GuestID LIMIT 1)) AS needle)
SELECT v.VisitID, COALESCE(CAST(r.MRN AS VARCHAR), 'GUEST-' || CAST(r.GuestID AS VARCHAR)) AS patient_key,
       CASE WHEN r.MRN IS NOT NULL THEN p.FullName ELSE g.FullName END AS FullName
FROM visit v JOIN registration r ON r.RegistrationID = v.RegistrationID
LEFT JOIN patient p ON p.MRN = r.MRN LEFT JOIN guest g ON g.GuestID = r.GuestID, n
WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006'
  AND ((r.MRN IS NOT NULL AND lower(p.FullName) LIKE '%' || n.needle || '%')
    OR (r.MRN IS NULL AND lower(g.FullName) LIKE '%' || n.needle || '%'))
