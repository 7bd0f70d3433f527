-- Discharge summary of each discharged kept visit.
SELECT v.VisitID AS VisitID, 'Discharge' AS SectionType, CAST(v.VisitID AS VARCHAR) AS SourceID,
       strftime(v.DischargeDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(v.DischargeTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(v.DischargeTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(v.DischargeTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(v.DischargeTime, ':', 1) AS INTEGER), TRY_CAST(split_part(v.DischargeTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(v.DischargeTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(v.DischargeTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(v.DischargeTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(v.DischargeTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(v.DischargeTime, ':', 1) AS INTEGER), TRY_CAST(split_part(v.DischargeTime, ':', 2) AS INTEGER), TRY_CAST(split_part(v.DischargeTime, ':', 3) AS INTEGER))
        WHEN trim(v.DischargeTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       v.PhysicianDischargedByName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       concat('Kondisi Keluar: ', v.DischargeCondition, ' | Cara Keluar: ', v.DischargeMethod,
              CASE WHEN NOT trim(COALESCE(v.DischargeRemarks, ''), ' ') = '' THEN ' | Keterangan: ' || v.DischargeRemarks END,
              CASE WHEN v.DateOfDeath IS NOT NULL
                   THEN concat(' | Meninggal: ', strftime(v.DateOfDeath, '%Y-%m-%d'), ' ', v.TimeOfDeath) END) AS SectionText
FROM visit v
WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006' AND v.DischargeDate IS NOT NULL
