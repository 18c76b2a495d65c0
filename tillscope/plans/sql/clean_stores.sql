SELECT DISTINCT * FROM stores
