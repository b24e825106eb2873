-- Header changes strictly after the checkpoint, before-images dropped.
SELECT * FROM order_changes WHERE Operation <> 3 AND (StartLSN > '00062cd0000000000000' OR (StartLSN = '00062cd0000000000000' AND SeqVal > '00000000000000000000'))
