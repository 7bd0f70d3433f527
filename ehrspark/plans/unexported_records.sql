WITH records AS (
    SELECT 'chief_complaint' AS source_table, ID AS id, VisitID, IsDeleted AS gone, false AS typed, true AS said
    FROM (SELECT DISTINCT * FROM chief_complaint)
    UNION ALL
    SELECT 'visit_note', ID, VisitID, IsDeleted, GCNoteType IS NOT NULL,
           trim(NoteText) NOT IN ('', '-')
    FROM (SELECT DISTINCT * FROM visit_note)
    UNION ALL
    SELECT 'diagnosis', ID, VisitID, IsDeleted, false, true FROM (SELECT DISTINCT * FROM diagnosis)
    UNION ALL
    SELECT 'observation', ID, VisitID, IsDeleted, false,
           CASE ObservationKind
               WHEN 'VITAL' THEN EXISTS (SELECT 1 FROM (SELECT unnest(VitalSigns) AS i) WHERE i.IsDeleted = false)
               WHEN 'ROS' THEN EXISTS (SELECT 1 FROM (SELECT unnest(Systems) AS i) WHERE i.IsDeleted = false)
           END
    FROM (SELECT DISTINCT * FROM observation)
    UNION ALL
    SELECT 'charge_order', TransactionID, VisitID, IsDeleted, false, OrderKind IN ('LAB', 'IMAGING')
    FROM (SELECT DISTINCT * FROM charge_order)
    UNION ALL
    SELECT 'medication', PrescriptionOrderDetailID, VisitID, false, false, true FROM (SELECT DISTINCT * FROM medication)
), reasons AS (
    SELECT source_table, CAST(id AS VARCHAR) AS SourceID, VisitID, CASE
        WHEN gone THEN 'deleted'
        WHEN gone IS NULL THEN 'no delete flag'
        WHEN NOT EXISTS (SELECT 1 FROM visit v WHERE v.VisitID = r.VisitID) THEN 'no visit'
        WHEN (SELECT any_value(GCVisitStatus) FROM visit v WHERE v.VisitID = r.VisitID) = 'X020^006' THEN 'cancelled visit'
        WHEN (SELECT any_value(GCVisitStatus) FROM visit v WHERE v.VisitID = r.VisitID) IS NULL THEN 'no visit status'
        WHEN typed THEN 'typed note'
        WHEN said IS NOT TRUE THEN 'no text'
    END AS reason
    FROM records r
)
SELECT * FROM reasons WHERE reason IS NOT NULL
