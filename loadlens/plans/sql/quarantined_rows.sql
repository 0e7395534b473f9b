-- Workbook rows whose date cannot be read.
SELECT row_id, upload_id, sheet_row, fecha, atleta, turno, md, distancia_total, tot_16, dis_25,
       mts_acc_3, mts_dcc_3, pot_met_20_mts, pot_met_55_mts,
       CASE WHEN fecha IS NULL OR t = '' THEN 'empty' ELSE 'unparsable' END AS reason
FROM sheet WHERE day IS NULL
