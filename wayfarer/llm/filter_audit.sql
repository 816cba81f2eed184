WITH docs AS (
  SELECT row_number() OVER () AS number, doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words
  FROM documents
),
originals AS (SELECT text, min(doc_id) AS original FROM docs GROUP BY text),
marks AS (
  SELECT doc_id, bool_or(quality IS NOT DISTINCT FROM 1) AS good, bool_or(toxic IS NOT DISTINCT FROM 1) AS toxic
  FROM labels WHERE doc_id IS NOT NULL GROUP BY doc_id
),
flags AS (
  SELECT number, part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
         [len(words) < 50,
          100 * len(list_distinct(words)) < 65 * len(words),
          100 * length(regexp_replace(docs.text, '[^A-Z]', '', 'g')) > 5 * length(docs.text),
          regexp_matches(docs.text, '[#$%&*|]'),
          coalesce(doc_id > original, false)] AS fails
  FROM docs JOIN originals USING (text) LEFT JOIN marks USING (doc_id)
),
letters AS (SELECT unnest(range(1, 6)) AS i),
orders AS (
  SELECT [a.i, b.i, c.i, d.i, e.i] AS places
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5
),
steps AS (
  SELECT array_to_string(list_transform(places, lambda p: substr('ABCDE', p, 1)), '') AS filter_order, s.i AS step,
         places[s.i] AS own, places[1:s.i - 1] AS before
  FROM orders, letters s
),
counted AS (
  SELECT part, filter_order, step, own,
         count_if(NOT fails[own] AND NOT gone) AS kept,
         count_if(fails[own] AND NOT gone) AS removed,
         count_if(fails[own] AND gone) AS redundant,
         count_if(fails[own] AND len(list_filter(fails, lambda f: f)) = 1) AS unique_fails,
         count_if(fails[own] AND NOT gone AND good) AS good_lost,
         count_if(fails[own] AND NOT gone AND toxic) AS toxic_lost
  FROM (SELECT *, len(list_filter(before, lambda b: fails[b])) > 0 AS gone FROM flags, steps)
  GROUP BY part, filter_order, step, own
)
SELECT part, filter_order, step::INT AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM counted
