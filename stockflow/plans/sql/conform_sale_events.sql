-- Every feed row in the sales table's columns, payment method spelled canonically when it can be.
SELECT sale_id, product_id, quantity, total, sold_at,
       CASE WHEN lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) IN ('cash', 'card', 'transfer')
            THEN lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) ELSE payment_method END AS payment_method
FROM sale_events
