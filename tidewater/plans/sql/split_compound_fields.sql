-- Recorder type (before the first dash) and serial (after it) of each receiver name.
SELECT DISTINCT receiver,
  CASE WHEN strpos(receiver, '-') > 0 THEN substr(receiver, 1, strpos(receiver, '-') - 1) ELSE receiver END AS recorder_type,
  CASE WHEN strpos(receiver, '-') > 0 THEN substr(receiver, strpos(receiver, '-') + 1) END AS recorder_serial
FROM rx_export WHERE receiver IS NOT NULL
