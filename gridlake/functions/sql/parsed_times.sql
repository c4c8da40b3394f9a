-- Select-list items over the text columns datetime_text and updated_text.
CASE WHEN strftime(try_cast(datetime_text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%gZ') = datetime_text
    THEN try_cast(datetime_text AS TIMESTAMP) END AS datetime,
CASE WHEN strftime(try_cast(updated_text AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%gZ') = updated_text
    THEN try_cast(updated_text AS TIMESTAMP) END AS updatedAt,
(datetime_text IS NULL) = (datetime IS NULL)
    AND (updated_text IS NULL) = (updatedAt IS NULL) AS sound
