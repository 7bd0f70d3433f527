WITH s AS (
    SELECT DISTINCT HealthcareID AS f, ParameterCode AS c, ParameterValue AS v FROM setting_parameter
    WHERE HealthcareID <> '' AND ParameterCode <> ''
), t AS (SELECT c, v FROM s WHERE f = (SELECT min(f) FROM s)),
others AS (SELECT * FROM s WHERE f <> (SELECT min(f) FROM s))
SELECT f AS HealthcareID, t.c AS ParameterCode, 'insert' AS Action, t.v AS ParameterValue
FROM (SELECT DISTINCT f FROM others) o, t
WHERE NOT EXISTS (SELECT 1 FROM others x WHERE x.f = o.f AND x.c = t.c)
UNION ALL
SELECT o.f, o.c, 'update', t.v FROM others o JOIN t ON t.c = o.c WHERE o.v IS DISTINCT FROM t.v
UNION ALL
SELECT o.f, o.c, 'delete', NULL FROM others o WHERE o.c NOT IN (SELECT c FROM t)
