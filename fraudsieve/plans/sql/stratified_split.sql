-- Each class ranked by seeded digest and cut at three and four fifths.
SELECT txn_id, class_label,
       CASE WHEN 5 * place <= 3 * size THEN 'train'
            WHEN 5 * place <= 4 * size THEN 'validation'
            ELSE 'test' END AS split
FROM (SELECT txn_id, class_label,
             row_number() OVER (PARTITION BY class_label ORDER BY md5('42:' || txn_id), txn_id) AS place,
             count(*) OVER (PARTITION BY class_label) AS size
      FROM transactions)
