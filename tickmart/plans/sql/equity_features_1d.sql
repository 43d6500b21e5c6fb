-- Feature table: daily bars, indicators and the text context.
SELECT * FROM feat
