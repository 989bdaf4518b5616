SELECT DISTINCT trim(regexp_replace(
    translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[\x09-\x0D ]+', ' ', 'g'), ' ') AS request
FROM chat_log
WHERE agent = 'web' AND role = 'user'
