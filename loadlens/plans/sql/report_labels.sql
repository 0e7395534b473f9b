-- Printed labels of comparison rows with a value.
SELECT squad, metric, athlete,
       printf('%.0f', round_even(value, 0) + 0.0) AS value_label,
       coalesce(printf('%.0f', round_even(hist_mean, 0) + 0.0), '0') AS mean_label,
       coalesce(printf('%.2f', round_even(z * 100, 0) / 100), 'NA') AS z_label
FROM cmp WHERE value IS NOT NULL
