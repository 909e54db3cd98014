SELECT * FROM book_upsert
