SELECT * RENAME (city AS store_city, region AS store_region) FROM stores_raw
