-- The fee tier lookup, renamed only.
SELECT
    "Id" AS FEETIER_ID,
    "Name" AS FEETIER_NAME,
    "Tier__c" AS FEETIER_TIER,
    "Quick_Name__c" AS FEETIER_QUICKNAME,
    CAST("Active__c" AS BOOLEAN) AS FEETIER_ACTIVE,
    "Fee_Basis__c" AS FEETIER_FEE_BASIS,
    CAST("Fee_Amount__c" AS DOUBLE) AS FEETIER_FEE_AMOUNT
FROM fee_tiers
