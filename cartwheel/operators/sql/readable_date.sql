-- The spellings in which an order date can be read.
SELECT ' *([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)? *'
       AS pattern
