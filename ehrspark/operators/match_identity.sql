-- First profile: kept visits of the busiest patient's MRN or whose name contains the sample guest name.
SELECT v.VisitID, v.MRN, v.PatientName FROM visit v
WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006'
  AND (v.MRN = (SELECT r.MRN FROM visit v JOIN registration r ON r.RegistrationID = v.RegistrationID
   WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006' AND r.MRN IS NOT NULL
   GROUP BY r.MRN ORDER BY count(*) DESC, r.MRN LIMIT 1)
       OR lower(v.PatientName) LIKE '%' || lower((SELECT trim(FullName, ' ') FROM guest WHERE trim(FullName, ' ') <> ''
   ORDER BY GuestID LIMIT 1)) || '%')
