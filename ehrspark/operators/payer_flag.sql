-- 1 when some visit of the registration is paid by the national insurer.
SELECT r.RegistrationNo,
       CASE WHEN EXISTS (
           SELECT 1 FROM visit v
           WHERE v.RegistrationNo = r.RegistrationNo
             AND v.CustomerType = 'BPJS'
             AND strpos(lower(v.BusinessPartnerName), 'bpjs kesehatan') > 0)
            THEN 1 ELSE 0 END AS is_bpjs
FROM (SELECT DISTINCT RegistrationNo FROM visit) r
