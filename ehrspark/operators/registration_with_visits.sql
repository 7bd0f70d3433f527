-- Every registration with its visits ordered by id (empty list when none).
SELECT r.RegistrationID, r.RegistrationNo, r.MRN, r.GuestID,
  COALESCE((SELECT list({'VisitID': v.VisitID, 'VisitDate': v.VisitDate, 'VisitTime': v.VisitTime,
                        'GCVisitStatus': v.GCVisitStatus, 'ServiceUnitName': v.ServiceUnitName,
                        'ParamedicName': v.ParamedicName} ORDER BY v.VisitID)
            FROM visit v WHERE v.RegistrationID = r.RegistrationID), []) AS visits
FROM registration r
