-- Long observations with the catalog's default order.
SELECT o.row_id, o.metric, c.default_order AS metric_order, o.athlete, o.squad, o.session_day,
       o.shift_norm, o.value
FROM observations o JOIN metric_catalog c ON c.metric = o.metric AND c.default_order IS NOT NULL
