SELECT * FROM {{shown_statistics}}
