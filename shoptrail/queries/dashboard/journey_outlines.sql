SELECT * FROM outlines
