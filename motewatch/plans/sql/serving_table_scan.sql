SELECT * FROM {{shown_statistics}} WHERE metric IS NOT NULL
