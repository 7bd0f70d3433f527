-- Header rows of kept visits: renamed columns, registration extras, visit timestamp, payer flag.
SELECT v.VisitID, v.RegistrationID, v.RegistrationNo, v.MRN, v.PatientName, v.DateOfBirth, v.Gender,
  v.VisitDate, v.VisitTime, v.DepartmentID, v.ServiceUnitName, v.ParamedicName AS AttendingPhysicianName,
  v.ClassName, v.GCVisitStatus, v.GCCaseType, v.CaseType AS CaseTypeText, v.VisitReason,
  v.HospitalizationIndication, v.PhysicianName AS DPJPName, v.DischargeDate, v.DischargeTime,
  v.GCDischargeCondition, v.DischargeCondition AS DischargeConditionText, v.GCDischargeMethod,
  v.DischargeMethod AS DischargeMethodText, v.DischargeRemarks, v.DateOfDeath, v.TimeOfDeath,
  v.LOSInDay, v.ReferrerName, v.ReferralToName, v.IsPreventiveCare, v.IsCurativeCare,
  v.IsRehabilitationCare, v.IsPalliativeCare,
  r.GCTriage AS TriageLevel, r.IsPregnant AS IsPregnantPatient, r.AgeInYear,
  strftime(v.VisitDate, '%Y-%m-%d') || 'T' || (CASE WHEN regexp_full_match(v.VisitTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(v.VisitTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(v.VisitTime, ':', 2) AS INTEGER) < 60
          THEN lpad(CAST(TRY_CAST(split_part(v.VisitTime, ':', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':' || split_part(v.VisitTime, ':', 2) || ':00'
        WHEN regexp_full_match(v.VisitTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(v.VisitTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(v.VisitTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(v.VisitTime, ':', 3) AS INTEGER) < 60
          THEN v.VisitTime
        WHEN trim(v.VisitTime, ' ') = '' THEN '00:00:00' END) AS registration_date,
  CASE WHEN EXISTS (SELECT 1 FROM visit p WHERE p.RegistrationNo = v.RegistrationNo
       AND p.CustomerType = 'BPJS' AND strpos(lower(p.BusinessPartnerName), 'bpjs kesehatan') > 0)
     THEN 1 ELSE 0 END AS is_bpjs
FROM visit v LEFT JOIN registration r ON r.RegistrationNo = v.RegistrationNo
WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006'
