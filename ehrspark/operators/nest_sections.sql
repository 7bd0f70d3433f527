-- Each kept visit with its non-blank sections in document order (NULL when none).
WITH s AS (
SELECT * FROM (
SELECT VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName, DiagnosisType, IsAbnormal, SectionText FROM (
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
) AS chief_complaint_sections
UNION ALL
SELECT VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName, DiagnosisType, IsAbnormal, SectionText FROM (
SELECT o.VisitID AS VisitID, 'ReviewOfSystem' AS SectionType, CAST(o.ID AS VARCHAR) AS SourceID,
       strftime(o.ObservationDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(o.ObservationTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(o.ObservationTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(o.ObservationTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 3) AS INTEGER))
        WHEN trim(o.ObservationTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       o.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       (SELECT string_agg(item, '; ' ORDER BY item) FROM (
          SELECT concat(s.ROSystem, ': ', CASE WHEN s.IsNotExamined THEN 'Not Examined' WHEN s.IsNormal THEN 'Normal' WHEN s.IsOther THEN 'Other' ELSE 'Abnormal' END, CASE WHEN NOT trim(COALESCE(s.Remarks, ''), ' ') = '' THEN ' : ' || s.Remarks END) AS item
          FROM (SELECT unnest(o.Systems) AS s) WHERE s.IsDeleted = false)) AS SectionText
FROM observation o
WHERE o.ObservationKind = 'ROS' AND o.IsDeleted = false AND o.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
) AS review_of_system_sections
UNION ALL
SELECT VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName, DiagnosisType, IsAbnormal, SectionText FROM (
SELECT o.VisitID AS VisitID, 'VitalSign' AS SectionType, CAST(o.ID AS VARCHAR) AS SourceID,
       strftime(o.ObservationDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(o.ObservationTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(o.ObservationTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(o.ObservationTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.ObservationTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 2) AS INTEGER), TRY_CAST(split_part(o.ObservationTime, ':', 3) AS INTEGER))
        WHEN trim(o.ObservationTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       o.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       (SELECT string_agg(item, '; ' ORDER BY item) FROM (
          SELECT concat(s.VitalSignLabel, ': ', CASE WHEN trim(COALESCE(s.VitalSignValue, ''), ' ') = '' THEN '-' WHEN s.GCValueType = 'X103^001' THEN concat(s.VitalSignValue, ' ', s.ValueUnit) ELSE s.VitalSignValue END) AS item
          FROM (SELECT unnest(o.VitalSigns) AS s) WHERE s.IsDeleted = false)) AS SectionText
FROM observation o
WHERE o.ObservationKind = 'VITAL' AND o.IsDeleted = false AND o.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
) AS vital_sign_sections
UNION ALL
SELECT VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName, DiagnosisType, IsAbnormal, SectionText FROM (
SELECT d.VisitID AS VisitID, 'Diagnosis' AS SectionType, CAST(d.ID AS VARCHAR) AS SourceID,
       strftime(d.DifferentialDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(d.DifferentialTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(d.DifferentialTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(d.DifferentialTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(d.DifferentialTime, ':', 1) AS INTEGER), TRY_CAST(split_part(d.DifferentialTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(d.DifferentialTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(d.DifferentialTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(d.DifferentialTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(d.DifferentialTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(d.DifferentialTime, ':', 1) AS INTEGER), TRY_CAST(split_part(d.DifferentialTime, ':', 2) AS INTEGER), TRY_CAST(split_part(d.DifferentialTime, ':', 3) AS INTEGER))
        WHEN trim(d.DifferentialTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       d.ParamedicName AS AuthorName, d.DiagnoseType AS DiagnosisType, false AS IsAbnormal,
       concat('Diagnosis (', COALESCE(d.DiagnoseType, '-'), '): ', d.DiagnosisText,
              CASE WHEN d.DiagnoseName IS NOT NULL THEN ' [' || d.DiagnoseName || ']' END) AS SectionText
FROM (SELECT DISTINCT * FROM diagnosis WHERE IsDeleted = false) d
WHERE d.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
) AS diagnosis_sections
UNION ALL
SELECT VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName, DiagnosisType, IsAbnormal, SectionText FROM (
WITH lines AS (
      SELECT DISTINCT *,
        concat(FractionName1, ' = ', COALESCE(TextValue, CAST(MetricResultValue AS VARCHAR)), ' ',
               MetricUnit,
               CASE WHEN ResultFlag IS NOT NULL AND ResultFlag <> 'N'
                    THEN ' (' || ResultFlag || ')' END,
               CASE WHEN trim(COALESCE(ReferenceRange, ''), ' ') <> ''
                         THEN ' [ref: ' || ReferenceRange || ']'
                    WHEN GCLabTestResultType = 'NUMERIC'
                         THEN concat(' [ref: ', CAST(MinMetricNormalValue AS VARCHAR), ' - ',
                                     CAST(MaxMetricNormalValue AS VARCHAR), ']')
                    ELSE concat(' [ref: ', TextNormalValue, ']') END) AS line
      FROM lab_result
    ),
orders AS (
  SELECT DISTINCT TransactionID, ItemID, VisitID, MRN, TransactionDate, TransactionTime,
         ParamedicName, ItemName1
  FROM charge_order
  WHERE OrderKind = 'LAB' AND IsDeleted = false AND VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
)
SELECT o.VisitID AS VisitID, 'Laboratory' AS SectionType, CAST(o.TransactionID AS VARCHAR) AS SourceID,
       strftime(o.TransactionDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(o.TransactionTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(o.TransactionTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(o.TransactionTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 3) AS INTEGER))
        WHEN trim(o.TransactionTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       o.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, EXISTS (SELECT 1 FROM lines l WHERE l.ChargeTransactionID = o.TransactionID AND l.ItemID = o.ItemID
                  AND l.ResultFlag IS NOT NULL AND l.ResultFlag <> 'N') AS IsAbnormal,
       concat(o.ItemName1, ': ', (SELECT string_agg(l.line, '; ' ORDER BY l.ItemDisplayOrder NULLS FIRST,
                 l.FractionDisplayOrder NULLS FIRST, l.line)
               FROM lines l WHERE l.ChargeTransactionID = o.TransactionID AND l.ItemID = o.ItemID)) AS SectionText, o.ItemID
FROM orders o
) AS laboratory_sections
UNION ALL
SELECT VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName, DiagnosisType, IsAbnormal, SectionText FROM (
SELECT o.VisitID AS VisitID, 'Imaging' AS SectionType, CAST(o.TransactionID AS VARCHAR) AS SourceID,
       strftime(o.TransactionDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(o.TransactionTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(o.TransactionTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(o.TransactionTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(o.TransactionTime, ':', 1) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 2) AS INTEGER), TRY_CAST(split_part(o.TransactionTime, ':', 3) AS INTEGER))
        WHEN trim(o.TransactionTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       o.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       concat(o.ItemName1, ': ', (SELECT string_agg(COALESCE(x.t, ''), '; ' ORDER BY x.t NULLS FIRST)
               FROM (SELECT r.ChargeTransactionID AS tid, d.ItemID AS iid, d.TestResult1 AS t
                     FROM (SELECT ChargeTransactionID, unnest(Details) AS d FROM imaging_result) r) x
               WHERE x.tid = o.TransactionID AND x.iid = o.ItemID)) AS SectionText, o.ItemID
FROM charge_order o
WHERE o.OrderKind = 'IMAGING' AND o.IsDeleted = false AND o.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
) AS imaging_sections
UNION ALL
SELECT VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName, DiagnosisType, IsAbnormal, SectionText FROM (
SELECT m.VisitID AS VisitID, 'Medication' AS SectionType, CAST(m.PrescriptionOrderDetailID AS VARCHAR) AS SourceID,
       CAST(NULL AS VARCHAR) AS SectionDate,
       CAST(NULL AS TIMESTAMP) AS SectionTime,
       CAST(NULL AS VARCHAR) AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       CASE WHEN m.IsCompound THEN concat('Racikan: ', m.CompoundDrugname, ' -> ', m.MedicationLine)
            ELSE concat(m.DrugName, ' ', CAST(m.Dose AS VARCHAR), ' ', m.DoseUnit, ', ', m.DosingFrequency,
                        ', Rute: ', m.Route, ', Jumlah: ', m.NumberOfDosageInString, ' ', m.DosingUnit) END AS SectionText
FROM medication m
WHERE m.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
) AS medication_sections
UNION ALL
SELECT VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName, DiagnosisType, IsAbnormal, SectionText FROM (
SELECT n.VisitID AS VisitID, CASE WHEN n.GCParamedicMasterType = 'X019^001' THEN 'PhysicianNote' ELSE 'NursingNote' END AS SectionType, CAST(n.ID AS VARCHAR) AS SourceID,
       strftime(n.NoteDate, '%Y-%m-%d') AS SectionDate,
       CASE WHEN regexp_full_match(n.NoteTime, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(n.NoteTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(n.NoteTime, ':', 2) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(n.NoteTime, ':', 1) AS INTEGER), TRY_CAST(split_part(n.NoteTime, ':', 2) AS INTEGER), 0)
        WHEN regexp_full_match(n.NoteTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(n.NoteTime, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(n.NoteTime, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(n.NoteTime, ':', 3) AS INTEGER) < 60
          THEN make_timestamp(1900, 1, 1, TRY_CAST(split_part(n.NoteTime, ':', 1) AS INTEGER), TRY_CAST(split_part(n.NoteTime, ':', 2) AS INTEGER), TRY_CAST(split_part(n.NoteTime, ':', 3) AS INTEGER))
        WHEN trim(n.NoteTime, ' ') = '' THEN TIMESTAMP '1900-01-01 00:00:00' END AS SectionTime,
       n.ParamedicName AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       n.NoteText AS SectionText
FROM (SELECT DISTINCT * FROM visit_note WHERE IsDeleted = false AND GCNoteType IS NULL
      AND NOT trim(COALESCE(NoteText, ''), ' ') = '') n
WHERE n.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
) AS note_sections
UNION ALL
SELECT VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName, DiagnosisType, IsAbnormal, SectionText FROM (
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
) AS discharge_sections
UNION ALL
SELECT VisitID, SectionType, SourceID, SectionDate, SectionTime, AuthorName, DiagnosisType, IsAbnormal, SectionText FROM (
WITH live AS (
  SELECT MRN, a.Allergen AS Allergen
  FROM (SELECT MRN, unnest(Allergies) AS a FROM patient)
  WHERE a IS NOT NULL AND COALESCE(a.IsDeleted, false) = false
)
SELECT v.VisitID AS VisitID, 'Allergy' AS SectionType, CAST(NULL AS VARCHAR) AS SourceID,
       CAST(NULL AS VARCHAR) AS SectionDate,
       CAST(NULL AS TIMESTAMP) AS SectionTime,
       CAST(NULL AS VARCHAR) AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       'Alergi: ' || COALESCE((SELECT string_agg(l.Allergen, '; ' ORDER BY l.Allergen)
                                 FROM live l WHERE l.MRN = v.MRN AND l.Allergen IS NOT NULL), '') AS SectionText
FROM visit v
WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006'
  AND EXISTS (SELECT 1 FROM live l WHERE l.MRN = v.MRN)
) AS allergy_sections
) AS u
WHERE SectionText IS NOT NULL AND trim(SectionText, ' ') NOT IN ('', '-')
)
SELECT v.VisitID, v.MRN,
  (SELECT list({'SectionType': s.SectionType, 'SourceID': s.SourceID, 'SectionDate': s.SectionDate,
         'SectionTime': s.SectionTime, 'AuthorName': s.AuthorName, 'DiagnosisType': s.DiagnosisType,
         'IsAbnormal': s.IsAbnormal, 'SectionText': s.SectionText}
      ORDER BY s.SectionType NULLS FIRST, s.SectionDate NULLS FIRST, s.SectionTime NULLS FIRST, s.SourceID NULLS FIRST,
      s.SectionText NULLS FIRST, s.AuthorName NULLS FIRST, s.DiagnosisType NULLS FIRST, s.IsAbnormal NULLS FIRST) FROM s WHERE s.VisitID = v.VisitID) AS sections
FROM visit v
WHERE v.GCVisitStatus IS NOT NULL AND v.GCVisitStatus <> 'X020^006'
