WITH RECURSIVE covers AS MATERIALIZED (
    SELECT visit_id, {'page_type': page_type, 'page_id': page_id} AS page,
           max(downstream_revenue) AS cover
    FROM downstream_revenue
    GROUP BY ALL
    HAVING cover > 0
), picks(step, chosen, gain, own_cover) AS (
    SELECT 0, []::STRUCT(page_type INTEGER, page_id VARCHAR)[], 0::DOUBLE, 0::DOUBLE
    UNION ALL
    SELECT step + 1, list_append(chosen, min(page)), arg_min(rise, page), arg_min(alone, page)
    FROM (
        SELECT step, chosen, page, sum(greatest(cover - covered, 0)) AS rise, sum(cover) AS alone,
               max(rise) OVER () AS largest
        FROM (
            SELECT step, chosen, page, cover,
                   max(if(page IN chosen, cover, 0)) OVER (PARTITION BY visit_id) AS covered
            FROM picks, covers
            WHERE step < 20
        )
        GROUP BY step, chosen, page
    )
    WHERE largest > 1e-6 AND rise >= largest * (1 - 1e-9)
    GROUP BY step, chosen
)
SELECT step, chosen[-1].page_type AS page_type, chosen[-1].page_id AS page_id, gain, own_cover,
       sum(gain) OVER (ORDER BY step) AS total_cover,
       total_cover / (SELECT sum(best) FROM (SELECT max(cover) best FROM covers GROUP BY visit_id))
           AS share
FROM picks
WHERE step > 0
