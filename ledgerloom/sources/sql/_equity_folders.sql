-- The folders for changes in equity and for the notes, in load order.
SELECT ['자본변동표', '주석', '자본변동표-연결'] AS names
