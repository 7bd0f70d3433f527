-- Prescription lines of kept visits as Medication sections.
SELECT m.VisitID AS VisitID, 'Medication' AS SectionType, CAST(m.PrescriptionOrderDetailID AS VARCHAR) AS SourceID,
       CAST(NULL AS VARCHAR) AS SectionDate,
       CAST(NULL AS TIMESTAMP) AS SectionTime,
       CAST(NULL AS VARCHAR) AS AuthorName, CAST(NULL AS VARCHAR) AS DiagnosisType, false AS IsAbnormal,
       CASE WHEN m.IsCompound THEN concat('Racikan: ', m.CompoundDrugname, ' -> ', m.MedicationLine)
            ELSE concat(m.DrugName, ' ', CAST(m.Dose AS VARCHAR), ' ', m.DoseUnit, ', ', m.DosingFrequency,
                        ', Rute: ', m.Route, ', Jumlah: ', m.NumberOfDosageInString, ' ', m.DosingUnit) END AS SectionText
FROM medication m
WHERE m.VisitID IN (SELECT VisitID FROM visit WHERE GCVisitStatus IS NOT NULL AND GCVisitStatus <> 'X020^006')
