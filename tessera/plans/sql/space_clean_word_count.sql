SELECT translate(word, '¡!"''#%,-.:;?¿{}', '') AS word, count(*) AS n FROM ({space_tokens}) AS t GROUP BY 1
