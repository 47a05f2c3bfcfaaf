-- An expression: the business type in lower case, without outer Unicode white space.
lower(regexp_replace(business_type, '\A[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+\z', '', 'g'))
