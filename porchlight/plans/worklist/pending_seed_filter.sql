-- The worklist rows without a status.
SELECT * FROM worklist_seeds WHERE rtrim(status, ' ') = ''
