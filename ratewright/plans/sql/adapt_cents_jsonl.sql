-- uses: normalised_rows
SELECT * EXCLUDE (source_file, feed_no, shop_ts) FROM normalised_rows
WHERE source_file = 'feed_cents'
