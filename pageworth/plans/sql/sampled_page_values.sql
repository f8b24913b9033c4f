WITH checksums AS (
    -- CRC-32 of the id's UTF-8 bytes, fed in bit by bit from the lowest.
    SELECT user_id,
           xor(4294967295, list_reduce(
               list_transform(
                   range(8 * strlen(user_id)),
                   lambda i: CAST(get_bit(CAST(encode(user_id) AS BIT), xor(i, 7)::INT) AS BIGINT)
               ),
               lambda crc, digit: xor(crc >> 1, xor(crc & 1, digit) * 3988292384),
               4294967295
           )) AS checksum
    FROM (SELECT DISTINCT user_id FROM visit_page_values)
)
SELECT page_type, page_id, avg(visit_value) AS mean_value, count(*) AS n, {{sd_of_values}} AS sd,
       10 * count(*) AS estimated_n
FROM visit_page_values
JOIN checksums USING (user_id)
WHERE checksum % 10 = 0
GROUP BY ALL
