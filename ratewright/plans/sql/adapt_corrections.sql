-- uses: normalised_rows
SELECT * EXCLUDE (feed_no, shop_ts) FROM normalised_rows WHERE vendor_code = 'DOGWOOD'
