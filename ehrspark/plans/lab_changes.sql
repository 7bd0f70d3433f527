with people as (
  select v.VisitID, coalesce(cast(r.MRN as varchar), 'GUEST-' || r.GuestID) as patient_key
  from visit v join registration r on r.RegistrationID = v.RegistrationID
  where v.GCVisitStatus <> 'X020^006' and (r.MRN is not null or r.GuestID is not null)),
daily as (
  select p.patient_key, l.ItemID, l.FractionName1, o.TransactionDate as result_date, max(l.MetricResultValue) as value
  from lab_result l
  join charge_order o on o.TransactionID = l.ChargeTransactionID and o.ItemID = l.ItemID
  join people p on p.VisitID = o.VisitID
  where o.OrderKind = 'LAB' and o.IsDeleted = false and l.MetricResultValue is not null
  group by all),
changes as (
  select a.*, b.value as previous_value, a.value - b.value as change
  from daily a join daily b using (patient_key, ItemID, FractionName1)
  where b.result_date = (select max(c.result_date) from daily c where c.patient_key = a.patient_key and c.ItemID = a.ItemID
                         and c.FractionName1 = a.FractionName1 and c.result_date < a.result_date))
select patient_key, ItemID, FractionName1, a.result_date, a.value, a.previous_value, a.change,
       (select count(*) filter (abs(b.change) >= abs(a.change)) / count(*)::double from changes b
        where b.ItemID = a.ItemID and b.FractionName1 = a.FractionName1) as share
from changes a
