WITH stays AS (
    SELECT coalesce(CAST(r.MRN AS VARCHAR), 'GUEST-' || r.GuestID) AS patient_key, v.VisitDate AS first_day,
           CASE WHEN v.DischargeDate >= v.VisitDate THEN v.DischargeDate
                WHEN v.DischargeDate IS NULL AND v.DepartmentID = 'INPATIENT' THEN DATE '9999-01-01'
                ELSE v.VisitDate END AS last_day
    FROM visit v JOIN registration r USING (RegistrationID)
    WHERE v.GCVisitStatus <> 'X020^006' AND (r.MRN IS NOT NULL OR r.GuestID IS NOT NULL)
), begins AS (
    -- A day begins an episode if no stay that began earlier reaches the day before it.
    SELECT DISTINCT patient_key, first_day FROM stays s
    WHERE NOT EXISTS (SELECT 1 FROM stays o WHERE o.patient_key = s.patient_key AND o.first_day < s.first_day
                      AND o.last_day >= s.first_day - 1)
), dated AS (
    SELECT s.*, (SELECT max(b.first_day) FROM begins b
                 WHERE b.patient_key = s.patient_key AND b.first_day <= s.first_day) AS start_date
    FROM stays s
)
SELECT patient_key,
       CAST((SELECT count(*) FROM begins b WHERE b.patient_key = d.patient_key AND b.first_day <= d.start_date) AS INTEGER) AS episode,
       start_date, nullif(max(last_day), DATE '9999-01-01') AS end_date, count(*) AS visits
FROM dated d GROUP BY patient_key, start_date
