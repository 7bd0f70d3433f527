-- Live chief complaints of kept visits (copies once) as ChiefComplaint sections.
SELECT c.VisitID AS VisitID, 'ChiefComplaint' AS SectionType, CAST(c.ID AS VARCHAR) AS SourceID,
       strftime(c.ObservationDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(c.ObservationTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(c.ObservationTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(c.ObservationTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(c.ObservationTime, ':', 1) AS INTEGER), TRY_CAST(split_part(c.ObservationTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(c.ObservationTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(c.ObservationTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(c.ObservationTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(c.ObservationTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(c.ObservationTime, ':', 1) AS INTEGER), TRY_CAST(split_part(c.ObservationTime, ':', 2) AS INTEGER), TRY_CAST(split_part(c.ObservationTime, ':', 3) AS INTEGER))
        WHEN trim(c.ObservationTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       c.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       concat('Keluhan Utama: ', c.ChiefComplaintText,
         CASE WHEN NOT trim(COALESCE(c.HPISummary, ''), ' ') = '' THEN ' | RPS (HPI): ' || c.HPISummary END,
         CASE WHEN NOT trim(COALESCE(c.PastMedicalHistory, ''), ' ') = '' THEN ' | Riwayat Penyakit Dahulu: ' || c.PastMedicalHistory END,
         CASE WHEN NOT trim(COALESCE(c.FamilyHistory, ''), ' ') = '' THEN ' | Riwayat Keluarga: ' || c.FamilyHistory END,
         CASE WHEN NOT trim(COALESCE(c.DiagnosticResultSummary, ''), ' ') = '' THEN ' | Catatan Hasil Pemeriksaan Penunjang: ' || c.DiagnosticResultSummary END,
         CASE WHEN NOT trim(COALESCE(c.PlanningSummary, ''), ' ') = '' THEN ' | Catatan Tindakan: ' || c.PlanningSummary END) AS SectionText
FROM (SELECT DISTINCT * FROM chief_complaint WHERE IsDeleted = false) c
WHERE c.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
