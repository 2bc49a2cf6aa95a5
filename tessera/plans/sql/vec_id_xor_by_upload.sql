SELECT upload_id, coalesce(bit_xor(vec_id), 0) AS checksum, count(*) AS rows FROM vectors GROUP BY 1
