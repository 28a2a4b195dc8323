SELECT * RENAME (region AS store_region) FROM stores_raw
