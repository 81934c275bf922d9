SELECT receiptId, receivedAt AS receivedText,
       CASE WHEN regexp_full_match(receivedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(receivedAt AS TIMESTAMPTZ) END AS receivedAt,
       CASE WHEN receivedAt IS NULL THEN NULL
            ELSE regexp_full_match(receivedAt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') AND TRY_CAST(receivedAt AS TIMESTAMPTZ) IS NOT NULL END AS valid
FROM receipts
