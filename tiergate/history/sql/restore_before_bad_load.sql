-- uses: first_bad_load
SELECT payment_id, order_id, method, paid_amount, _loaded_at AT TIME ZONE 'UTC' AS _loaded_at, _source_file
FROM bronze_payments p
ANTI JOIN first_bad_load ON table_name = 'bronze_payments' AND p._loaded_at AT TIME ZONE 'UTC' >= doubled_at
