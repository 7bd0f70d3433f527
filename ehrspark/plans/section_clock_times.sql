-- Distinct stored clock texts per column, read strictly and with the dot repair.
SELECT source_table, source_column, raw,
  CASE WHEN regexp_full_match(raw, '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(raw, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(raw, ':', 2) AS INTEGER) < 60
          THEN lpad(CAST(TRY_CAST(split_part(raw, ':', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':' || split_part(raw, ':', 2) || ':00'
        WHEN regexp_full_match(raw, '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(raw, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(raw, ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(raw, ':', 3) AS INTEGER) < 60
          THEN raw
        WHEN trim(raw, ' ') = '' THEN '00:00:00' END AS strict,
  CASE WHEN regexp_full_match(replace(raw, '.', ':'), '[0-9]{1,2}:[0-9]{2}') AND TRY_CAST(split_part(replace(raw, '.', ':'), ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(replace(raw, '.', ':'), ':', 2) AS INTEGER) < 60
          THEN lpad(CAST(TRY_CAST(split_part(replace(raw, '.', ':'), ':', 1) AS INTEGER) AS VARCHAR), 2, '0') || ':' || split_part(replace(raw, '.', ':'), ':', 2) || ':00'
        WHEN regexp_full_match(replace(raw, '.', ':'), '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(split_part(replace(raw, '.', ':'), ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(replace(raw, '.', ':'), ':', 2) AS INTEGER) < 60 AND TRY_CAST(split_part(replace(raw, '.', ':'), ':', 3) AS INTEGER) < 60
          THEN replace(raw, '.', ':') END AS repaired
FROM (
SELECT DISTINCT 'visit' AS source_table, 'VisitTime' AS source_column, VisitTime AS raw FROM visit
UNION
SELECT DISTINCT 'visit' AS source_table, 'DischargeTime' AS source_column, DischargeTime AS raw FROM visit
UNION
SELECT DISTINCT 'visit' AS source_table, 'TimeOfDeath' AS source_column, TimeOfDeath AS raw FROM visit
UNION
SELECT DISTINCT 'chief_complaint' AS source_table, 'ObservationTime' AS source_column, ObservationTime AS raw FROM chief_complaint
UNION
SELECT DISTINCT 'visit_note' AS source_table, 'NoteTime' AS source_column, NoteTime AS raw FROM visit_note
UNION
SELECT DISTINCT 'diagnosis' AS source_table, 'DifferentialTime' AS source_column, DifferentialTime AS raw FROM diagnosis
UNION
SELECT DISTINCT 'observation' AS source_table, 'ObservationTime' AS source_column, ObservationTime AS raw FROM observation
UNION
SELECT DISTINCT 'charge_order' AS source_table, 'TransactionTime' AS source_column, TransactionTime AS raw FROM charge_order
) AS r
